-- Spark type of each declared field type, and whether it can be honoured.
WITH m AS (
  SELECT *, CASE data_type
    WHEN 'boolean' THEN 'boolean' WHEN 'int8' THEN 'tinyint' WHEN 'int16' THEN 'smallint' WHEN 'int32' THEN 'int'
    WHEN 'int64' THEN 'bigint' WHEN 'u_int8' THEN 'smallint' WHEN 'uint8' THEN 'smallint' WHEN 'u_int16' THEN 'int'
    WHEN 'u_int32' THEN 'bigint' WHEN 'u_int64' THEN 'decimal(20,0)' WHEN 'float32' THEN 'float'
    WHEN 'float64' THEN 'double' WHEN 'utf8' THEN 'string' WHEN 'binary' THEN 'binary' WHEN 'date32' THEN 'date'
    WHEN 'date64' THEN 'date' WHEN 'time32_millisecond' THEN 'int' WHEN 'time64_microsecond' THEN 'bigint'
    WHEN 'timestamp_nanosecond' THEN 'bigint' WHEN 'long' THEN 'bigint' WHEN 'int' THEN 'int'
    WHEN 'timestamp' THEN 'timestamp' WHEN 'timestamp_second' THEN 'timestamp'
    WHEN 'timestamp_millisecond' THEN 'timestamp' WHEN 'timestamp_microsecond' THEN 'timestamp'
    WHEN 'list' THEN 'array' WHEN 'struct' THEN 'struct' WHEN 'map' THEN 'map'
    WHEN 'decimal128' THEN CASE
      WHEN precision IS NULL OR precision > 38 OR precision < 1 THEN NULL
      WHEN coalesce(scale, 0) < 0 THEN 'decimal(' || (precision - scale) || ',0)'
      ELSE 'decimal(' || precision || ',' || coalesce(scale, 0) || ')' END
  END AS spark_type FROM declared_fields
)
SELECT stream_name, schema_version, field_path, data_type, spark_type, spark_type IS NOT NULL AS supported FROM m
