-- Raw bar lines typed by name: ticker from the Ticker field or the file name, junk header line dropped.
SELECT file_name, line_no,
       CASE WHEN trim(coalesce(raw_ticker, '')) <> '' THEN trim(raw_ticker)
            ELSE replace(regexp_replace(file_name, '\.csv$', ''), '_', '.') END AS ticker,
       CAST(try_strptime(trim(raw_date), '%Y-%m-%d') AS TIMESTAMP) AS ts,
       CASE WHEN CAST(TRY_CAST(trim(raw_open) AS DOUBLE) AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE TRY_CAST(trim(raw_open) AS DOUBLE) END AS open,
       CASE WHEN CAST(TRY_CAST(trim(raw_high) AS DOUBLE) AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE TRY_CAST(trim(raw_high) AS DOUBLE) END AS high,
       CASE WHEN CAST(TRY_CAST(trim(raw_low) AS DOUBLE) AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE TRY_CAST(trim(raw_low) AS DOUBLE) END AS low,
       CASE WHEN CAST(TRY_CAST(trim(raw_close) AS DOUBLE) AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE TRY_CAST(trim(raw_close) AS DOUBLE) END AS close,
       CAST(trunc(TRY_CAST(trim(raw_volume) AS DOUBLE)) AS BIGINT) AS volume
FROM bar_files WHERE line_no <> 2
