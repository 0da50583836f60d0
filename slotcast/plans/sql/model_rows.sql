-- The complete rows of the model's input, split into the training year and the test months.
-- uses: noshow_dataset
SELECT *, if(year(appointmentdate) = 2021, 'train', 'test') AS split
FROM noshow_dataset
WHERE appointmentdate >= DATE '2021-01-01' AND COLUMNS(*) IS NOT NULL
