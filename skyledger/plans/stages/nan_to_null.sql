SELECT designation, IF(isnan(COLUMNS('mpro$|^[jhk]_m')), NULL, COLUMNS('mpro$|^[jhk]_m')) FROM survey
