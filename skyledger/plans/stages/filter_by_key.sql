SELECT * FROM sed WHERE designation IN {{names_to_remove}}
