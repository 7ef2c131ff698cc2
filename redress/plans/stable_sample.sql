-- The lowest-hash sample of eligible complaints.
SELECT complaint_id, sample_key FROM {{sample_members}} s
