-- The model's rows with their split and class weight.
-- uses: model_rows
SELECT appointmentid, appointmentdate, split, slot_noshow,
       if(split = 'train',
          count(*) OVER (PARTITION BY split)
              / (2 * count(*) OVER (PARTITION BY split, slot_noshow)),
          NULL) AS class_weight
FROM model_rows
