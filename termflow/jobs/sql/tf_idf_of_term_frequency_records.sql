-- The second scoring stage: tf * ln(G / df) with the guarded document count G.
WITH records AS (
  SELECT DISTINCT ON (seq) seq, key AS term, document, tf, document_count, log_partition, log_offset
  FROM term_frequency_records
), with_df AS (
  SELECT *, row_number() OVER (PARTITION BY term ORDER BY seq)::BIGINT AS df FROM records
), guarded AS (
  SELECT *, max(greatest(document_count, df)) OVER (PARTITION BY log_partition ORDER BY log_offset
                                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS g
  FROM with_df
)
SELECT seq, document AS key, term, tf * ln(g::DOUBLE / df::DOUBLE) AS tf_idf, g AS document_count FROM guarded
