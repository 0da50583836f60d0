-- The model's input with the served model's scores.
-- uses: noshow_dataset, stored_model_scores
SELECT noshow_dataset.*, probability, prediction
FROM noshow_dataset
JOIN stored_model_scores USING (appointmentid)
WHERE input = 'dataset' AND modelname = 'resampled'
