SELECT designation, w1mpro, w1sigmpro, w4mpro, w4sigmpro FROM {{cuts_passed}} WHERE cuts[3]
