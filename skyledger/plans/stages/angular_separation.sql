SELECT designation, 7200 * degrees(asin(least(1, sqrt(
    pow(sin(radians(new.lat - old.lat) / 2), 2)
    + cos(radians(old.lat)) * cos(radians(new.lat)) * pow(sin(radians(new.lon - old.lon) / 2), 2)
)))) AS sep_arcsec
FROM {{placed_sources}} old JOIN {{placed_release}} new USING (designation)
