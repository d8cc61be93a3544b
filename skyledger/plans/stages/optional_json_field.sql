SELECT line_no, wise_id, im_2massj, im_2massk FROM {{subject_documents}} WHERE missing IS NULL
