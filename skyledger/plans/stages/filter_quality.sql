SELECT designation, w1snr, w4snr, w4rchi2, w4nm FROM {{cuts_passed}} WHERE list_bool_and(cuts[4:10])
