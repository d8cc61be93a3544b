-- Each row of the release with a flag per selection cut; the thirteenth tells whether it is extended.
SELECT *, [passed IS TRUE FOR passed IN [
    w1mpro > 3.5,
    w4mpro < w1mpro - 0.25,
    w1mpro > 5 * sqrt(w1sigmpro * w1sigmpro + w4sigmpro * w4sigmpro) + w4mpro,
    w1snr >= 10,
    w4snr >= 10,
    w4rchi2 < 1.3,
    w4nm > 5,
    na = 0,
    nb = 1,
    n_2mass = 1,
    NOT regexp_matches(cc_flags, '(?s)^(...)?[DHOP]'),
    xscprox IS NULL OR xscprox > 30,
    ext_flg > 0
]] AS cuts
FROM (
    SELECT designation, glat, w4nm, na, nb, n_2mass, cc_flags, ext_flg,
        IF(isnan(COLUMNS('mpro$|snr$|w4rchi2|xscprox')), NULL, COLUMNS('mpro$|snr$|w4rchi2|xscprox'))
    FROM survey
)
