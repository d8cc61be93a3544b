-- The sources after a release is merged in, without the ids of the new ones.
WITH old AS (
    SELECT id, designation, ra, dec, glon, glat,
        IF(isnan(COLUMNS('mpro$|^[jhk]_m')), NULL, COLUMNS('mpro$|^[jhk]_m'))
    FROM sed
), new AS (
    SELECT designation, ra, dec, glon, glat,
        IF(isnan(COLUMNS('mpro$|^[jhk]_m')), NULL, COLUMNS('mpro$|^[jhk]_m'))
    FROM survey
), compared AS (
    SELECT id, designation, (
        (old.ra IS DISTINCT FROM new.ra)::INT
        + (old.dec IS DISTINCT FROM new.dec)::INT
        + (old.glon IS DISTINCT FROM new.glon)::INT
        + (old.glat IS DISTINCT FROM new.glat)::INT
        + (old.w1mpro IS DISTINCT FROM new.w1mpro)::INT
        + (old.w1sigmpro IS DISTINCT FROM new.w1sigmpro)::INT
        + (old.w2mpro IS DISTINCT FROM new.w2mpro)::INT
        + (old.w2sigmpro IS DISTINCT FROM new.w2sigmpro)::INT
        + (old.w3mpro IS DISTINCT FROM new.w3mpro)::INT
        + (old.w3sigmpro IS DISTINCT FROM new.w3sigmpro)::INT
        + (old.w4mpro IS DISTINCT FROM new.w4mpro)::INT
        + (old.w4sigmpro IS DISTINCT FROM new.w4sigmpro)::INT
        + (old.j_m_2mass IS DISTINCT FROM new.j_m_2mass)::INT
        + (old.j_msig_2mass IS DISTINCT FROM new.j_msig_2mass)::INT
        + (old.h_m_2mass IS DISTINCT FROM new.h_m_2mass)::INT
        + (old.h_msig_2mass IS DISTINCT FROM new.h_msig_2mass)::INT
        + (old.k_m_2mass IS DISTINCT FROM new.k_m_2mass)::INT
        + (old.k_msig_2mass IS DISTINCT FROM new.k_msig_2mass)::INT
    ) AS n_changed
    FROM old JOIN new USING (designation)
)
SELECT id AS stored_id, new.*, n_changed,
    CASE WHEN id IS NULL THEN 'inserted' WHEN n_changed = 0 THEN 'unchanged' ELSE 'updated' END AS action
FROM new LEFT JOIN compared ON compared.designation = new.designation
UNION ALL
SELECT *, NULL, 'retained' FROM old ANTI JOIN new USING (designation)
