-- with: candidates
SELECT * FROM candidates
