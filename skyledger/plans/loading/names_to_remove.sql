SELECT DISTINCT designation FROM {{names_on_lists}} WHERE starts_with(file_name, 'remove_')
