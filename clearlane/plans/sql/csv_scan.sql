WITH lines AS ($csv_fields),
picked AS (
    SELECT file_path, r.line_no,
        [r.fields[list_position(h.fields, name)]
         FOR name IN ['ID', 'Street', 'Severity', 'Start_Lat', 'Start_Lng', 'Visibility(mi)']] AS raw
    FROM lines r JOIN lines h USING (file_path)
    WHERE h.is_header AND NOT r.is_header AND NOT r.is_blank
),
typed AS (
    SELECT *, [$finite_decimal FOR t IN raw] AS numbers,
        [if(t IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
                  '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'), NULL, t) FOR t IN raw] AS texts
    FROM picked
)
SELECT file_path, line_no, texts[1] AS report_ref, texts[2] AS street,
    numbers[3] AS severity, numbers[4] AS start_lat, numbers[5] AS start_lng, numbers[6] AS visibility_mi
FROM typed
