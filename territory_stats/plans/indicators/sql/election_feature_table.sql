SELECT vote.code_departement, election_year, election_year - 1 AS annee,
       arg_max(indicator_value, past.annee) FILTER (indicator = 'crime_rate') AS crime_rate,
       arg_max(indicator_value, past.annee) FILTER (indicator = 'unemployment_rate')
           AS unemployment_rate,
       arg_max(indicator_value, past.annee) FILTER (indicator = 'income') AS income,
       arg_max(indicator_value, past.annee) FILTER (indicator = 'senior_share') AS senior_share,
       arg_max(indicator_value, past.annee) FILTER (indicator = 'employed_share') AS employed_share,
       share_gauche, share_centre, share_droite, leading_family
FROM family_vote_shares AS vote
LEFT JOIN indicator_values AS past
  ON past.code_departement = vote.code_departement AND past.annee < election_year
WHERE tour = 't1' GROUP BY ALL
