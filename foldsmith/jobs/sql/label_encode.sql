-- with: text_codes
SELECT * FROM text_codes
