SELECT ddid, classified_as FROM {{loaded_labels}}
