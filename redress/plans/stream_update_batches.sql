-- The streamed table ends equal to the batch merge of all update batches.
SELECT * FROM {{merge_updates_into_table}} m
