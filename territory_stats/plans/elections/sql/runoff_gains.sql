WITH duels AS (
    SELECT election_year, own.candidate AS finalist, other.candidate AS rival
    FROM national_results AS own JOIN national_results AS other USING (election_year, tour)
    WHERE tour = 't2' AND own.place + other.place = 3
), paired AS (
    SELECT code_departement, id_brut_miom, election_year, finalist,
           sum(if(tour = 't1' AND candidate = finalist, voix, 0)) AS own_first,
           sum(if(tour = 't2' AND candidate = finalist, voix, 0)) AS own_second,
           sum(if(tour = 't1' AND candidate = rival, voix, 0)) AS rival_first,
           sum(if(tour = 't2' AND candidate = rival, voix, 0)) AS rival_second
    FROM counted_lines JOIN duels USING (election_year)
    WHERE id_brut_miom IS NOT NULL GROUP BY ALL HAVING count(DISTINCT tour) = 2
)
SELECT code_departement, election_year, finalist AS candidate, count(*) AS stations,
       sum(own_first)::BIGINT AS first_votes, sum(own_second)::BIGINT AS second_votes,
       count(*) FILTER (own_first < rival_first AND own_second > rival_second) AS stations_turned
FROM paired GROUP BY ALL
