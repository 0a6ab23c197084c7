SELECT * FROM entries
WHERE edition IN ('1972 Winter', '1976 Winter', '1980 Winter', '1984 Winter', '1988 Winter',
                  '1992 Winter', '1994 Winter', '1998 Winter', '2002 Winter')
