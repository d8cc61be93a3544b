SELECT designation FROM {{build_removal_lists}}
