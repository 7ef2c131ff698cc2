-- Lowest-hash sample of the existing sample plus eligible update complaints; existing rows win.
SELECT complaint_id, sample_key, date_received, company_response FROM (
  SELECT u.*, k.sample_key
  FROM (
    SELECT complaint_id, date_received, company_response FROM {{sample_members}} s
    UNION ALL
    SELECT b.complaint_id, b.date_received, b.company_response
    FROM {{clean_update_batches}} b
    WHERE b.date_received >= DATE '2024-01-01'
      AND b.complaint_id NOT IN (SELECT complaint_id FROM {{sample_members}} s2)
  ) u
  JOIN (SELECT complaint_id, CAST(xor(x4, x4 >> 31) AS DECIMAL(20,0)) AS sample_key FROM (
          SELECT complaint_id, CAST(((x3 & 4294967295)::HUGEINT * 10723151780598845931 + (((x3 >> 32)::HUGEINT * 10723151780598845931) % 4294967296) * 4294967296) % 18446744073709551616 AS UBIGINT) AS x4
          FROM (SELECT complaint_id, xor(x2, x2 >> 27) AS x3 FROM (
            SELECT complaint_id, CAST(((x1 & 4294967295)::HUGEINT * 13787848793156543929 + (((x1 >> 32)::HUGEINT * 13787848793156543929) % 4294967296) * 4294967296) % 18446744073709551616 AS UBIGINT) AS x2
            FROM (SELECT complaint_id, xor(x0, x0 >> 30) AS x1 FROM (
              SELECT complaint_id, CAST((complaint_id::HUGEINT + 18446744073709551616) % 18446744073709551616 AS UBIGINT) AS x0
              FROM (SELECT complaint_id FROM {{sample_members}} s3 UNION SELECT complaint_id FROM {{clean_update_batches}} b2) ids
            ) a) b) c) d) e
  ) k USING (complaint_id)
  QUALIFY row_number() OVER (ORDER BY k.sample_key) <= 250000
) f
