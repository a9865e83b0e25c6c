SELECT any_value(scaler_mean) AS scaler_mean, any_value(scaler_scale) AS scaler_scale FROM ($street_features)
