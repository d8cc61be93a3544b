SELECT * FROM {{names_on_lists}} WHERE starts_with(file_name, 'remove_') OR starts_with(file_name, 'watch_')
