-- The absolute value of the 64-bit hash of (cell_x, cell_y).
list_transform(
    [(list_reduce(
        [((if(c = -1, -2, c)::HUGEINT + 18446744073709551616) % 18446744073709551616)::UHUGEINT
            FOR c IN [cell_x, cell_y]],
        lambda h, lane: (
            (((h + lane * 14029467366897019727::UHUGEINT) & 8589934591::UHUGEINT) << 31::UHUGEINT)
            | (((h + lane * 14029467366897019727::UHUGEINT) & 18446744073709551615::UHUGEINT) >> 33::UHUGEINT)
        ) * 11400714785074694791::UHUGEINT % 18446744073709551616::UHUGEINT,
        2870177450012600261::UHUGEINT
    )::HUGEINT + 2870177450013471924) % 18446744073709551616],
    lambda h: if(h = 18446744073709551615, 1546275796, least(h, 18446744073709551616 - h))
)[1]
