SELECT * RENAME (visibility_mi AS visibility) FROM ($drop_incomplete)
