-- The number that the text `t` spells, or null.
if(regexp_full_match(t, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *') AND isfinite(try_cast(t AS DOUBLE)),
    try_cast(t AS DOUBLE), NULL)
