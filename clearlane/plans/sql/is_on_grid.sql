try_cast(trunc(lat / 0.02) AS INTEGER) IS NOT NULL AND try_cast(trunc(lon / 0.02) AS INTEGER) IS NOT NULL
