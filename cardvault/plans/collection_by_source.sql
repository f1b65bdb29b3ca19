-- Card holdings recorded by the OJA app.
SELECT id, printing_id, quantity, condition, is_graded, grading_company, cert_number, grade, source_app
FROM collection_item
WHERE source_app = 'OJA'
