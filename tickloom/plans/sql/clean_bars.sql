-- Lenient cleaning of raw bar lines: date, close and volume required; the last line wins.
WITH typed AS (
  SELECT file_name, line_no,
         CASE WHEN trim(coalesce(raw_ticker, '')) <> '' THEN trim(raw_ticker)
              ELSE replace(regexp_replace(file_name, '\.csv$', ''), '_', '.') END AS ticker,
         CAST(try_strptime(trim(raw_date), '%Y-%m-%d') AS TIMESTAMP) AS ts,
         TRY_CAST(trim(raw_open) AS DOUBLE) AS open, TRY_CAST(trim(raw_high) AS DOUBLE) AS high,
         TRY_CAST(trim(raw_low) AS DOUBLE) AS low, TRY_CAST(trim(raw_close) AS DOUBLE) AS close,
         CAST(trunc(TRY_CAST(trim(raw_volume) AS DOUBLE)) AS BIGINT) AS volume
  FROM bar_files WHERE line_no <> 2
), ok AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, ts ORDER BY line_no DESC) AS k
  FROM typed WHERE ts IS NOT NULL AND close IS NOT NULL AND CAST(close AS VARCHAR) NOT ILIKE '%nan%' AND volume IS NOT NULL
)
SELECT ticker, ts,
       CASE WHEN CAST(open AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE open END AS open,
       CASE WHEN CAST(high AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE high END AS high,
       CASE WHEN CAST(low AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE low END AS low,
       close, volume
FROM ok WHERE k = 1
