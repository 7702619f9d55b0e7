WITH entries AS (
    SELECT fetch_no, generate_subscripts(custom_fields_values, 1) AS entry_no,
           unnest(custom_fields_values) AS entry
    FROM all_fetches
), winners AS (
    SELECT fetch_no, folded(entry.field_name) AS field, entry.field_type, entry.field_values
    FROM entries
    QUALIFY row_number() OVER (PARTITION BY fetch_no, field ORDER BY entry_no DESC) = 1
), scalars AS (
    SELECT *, valid_json(written) AS scalar
    FROM (SELECT fetch_no, field, field_type, generate_subscripts(field_values, 1) AS value_no,
                 unnest(field_values) AS written FROM winners)
), texts AS (
    SELECT fetch_no, field, value_no, CASE
        WHEN json_type(scalar) = 'VARCHAR' THEN nullif(scalar ->> '$', '')
        WHEN json_type(scalar) = 'BOOLEAN' THEN if(trim(written) = 'true', 'Si', 'No')
        WHEN json_type(scalar) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE
            WHEN field_type IN ('date', 'birthday', 'date_time')
            THEN left(local_time(floor(try_cast(written AS DOUBLE))::BIGINT)::VARCHAR,
                      if(field_type = 'date_time', 19, 10))
            ELSE trim(written) END
        END AS text
    FROM scalars
)
SELECT fetch_no, field, string_agg(text, ' | ' ORDER BY value_no) AS field_value
FROM winners LEFT JOIN texts USING (fetch_no, field)
WHERE field <> ''
GROUP BY fetch_no, field
