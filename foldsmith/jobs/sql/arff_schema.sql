-- with: arff_attributes
SELECT * FROM arff_attributes
