-- Every problem of every control document.
SELECT _id, 'blank_topic' AS problem FROM offset_control
WHERE topic_name IS NULL OR regexp_replace(topic_name, '\s', '', 'g') = ''
UNION ALL
SELECT _id, 'blank_group' FROM offset_control
WHERE product_grp IS NULL OR regexp_replace(product_grp, '\s', '', 'g') = ''
UNION ALL
SELECT _id, 'blank_brokers' FROM offset_control
WHERE brokers IS NULL OR regexp_replace(brokers, '\s', '', 'g') = ''
UNION ALL
SELECT _id, 'bad_table_name' FROM offset_control
WHERE raw_table_name IS NULL OR NOT regexp_full_match(raw_table_name, '[^.]+\.[^.]+')
UNION ALL
SELECT _id, 'blank_table_path' FROM offset_control
WHERE raw_table_path IS NULL OR regexp_replace(raw_table_path, '\s', '', 'g') = ''
UNION ALL
SELECT _id, 'key_mismatch' FROM offset_control
WHERE _id IS DISTINCT FROM topic_name || '_' || product_grp
UNION ALL
SELECT _id, 'bad_retention' FROM offset_control
WHERE raw_table_retention IS NOT NULL AND raw_table_retention < 1
UNION ALL
SELECT _id, 'bad_offset_map' FROM offset_control
WHERE len(list_filter(map_keys(till_offset), lambda k: NOT regexp_full_match(k, '[0-9]+'))) > 0
