-- The model's age bins, with both ends included.
SELECT *
FROM (VALUES ('<=26', -9999, 26), ('27-34', 27, 34), ('35-39', 35, 39), ('40-53', 40, 53),
             ('54-64', 54, 64), ('65-82', 65, 82), ('>82', 83, 9999))
    AS bins(age_category, youngest, oldest)
