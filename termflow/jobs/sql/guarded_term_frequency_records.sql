-- Distinct term-frequency records with df and the guarded document count.
WITH records AS (
  SELECT DISTINCT ON (seq) seq, key AS term, document, tf, document_count, log_partition, log_offset
  FROM term_frequency_records
), with_df AS (
  SELECT *, row_number() OVER (PARTITION BY term ORDER BY seq)::BIGINT AS df FROM records
)
SELECT seq, term, document, document_count, df,
       max(greatest(document_count, df)) OVER (PARTITION BY log_partition ORDER BY log_offset
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS guarded
FROM with_df
