-- Every row of the three text topics.
SELECT seq, key, text, topic FROM text_records WHERE topic IN ('texts', 'texts-archive', 'texts-eu')
