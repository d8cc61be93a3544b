SELECT designation, w1mpro, w4mpro FROM {{cuts_passed}} WHERE cuts[1] AND cuts[2]
