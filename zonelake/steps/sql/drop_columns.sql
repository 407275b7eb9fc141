SELECT * EXCLUDE (BR, KM, LATITUDE, LONGITUDE, DELEGACIA, UOP, USO_SOLO, FERIDOS_LEVES, FERIDOS_GRAVES,
                  IGNORADOS)
FROM rename_columns
