-- Chart label of each emerging risk.
SELECT product, issue,
       CASE WHEN issue IS NOT NULL THEN
         array_to_string(list_filter(regexp_split_to_array(product, '[\t\n\x0B\f\r \x1C-\x1F\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda w: w <> '')[1:3], ' ')
         || ' — ' || substring(issue, 1, 30) END AS risk_label
FROM {{emerging_risks}} r
