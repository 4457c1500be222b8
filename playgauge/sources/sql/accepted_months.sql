SELECT date FROM shard_manifest JOIN ${shard_layouts} USING (path, has_header)
GROUP BY date
HAVING bool_and(names IS NOT NULL)
