-- with: text_codes
SELECT row_id,
    if(isfinite(COLUMNS(s.* EXCLUDE (row_id, site, diet, smoker, referral, class))),
        COLUMNS(s.* EXCLUDE (row_id, site, diet, smoker, referral, class)), 0),
    a.code AS site, b.code AS diet, c.code AS smoker, d.code AS referral, ifnull(class, 0) AS class
FROM screenings s
JOIN text_codes a ON a.column_name = 'site' AND a.value = ifnull(s.site, '0')
JOIN text_codes b ON b.column_name = 'diet' AND b.value = ifnull(s.diet, '0')
JOIN text_codes c ON c.column_name = 'smoker' AND c.value = ifnull(s.smoker, '0')
JOIN text_codes d ON d.column_name = 'referral' AND d.value = ifnull(s.referral, '0')
