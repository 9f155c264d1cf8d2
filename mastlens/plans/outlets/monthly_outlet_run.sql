-- The labels that a run in December 2021 publishes.
-- uses: optimum_outlet_labels
SELECT * FROM optimum_outlet_labels WHERE periode = '202111'
