SELECT designation, xscprox FROM {{cuts_passed}} WHERE cuts[12]
