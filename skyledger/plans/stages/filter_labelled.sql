SELECT * FROM classifications WHERE ddid IS NOT NULL AND classified_as IS NOT NULL
