-- The streamed sample ends equal to folding all update batches at once.
SELECT * FROM {{merge_batch_into_sample}} m
