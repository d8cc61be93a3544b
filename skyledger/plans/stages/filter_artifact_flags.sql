SELECT designation, cc_flags FROM {{cuts_passed}} WHERE cuts[11]
