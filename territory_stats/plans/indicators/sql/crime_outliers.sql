WITH centred AS (
    SELECT code_departement, indicateur, annee, rate, median(rate) OVER series AS median_rate
    FROM usable_figures WINDOW series AS (PARTITION BY code_departement, indicateur)
    QUALIFY count(*) OVER series >= 5
), scaled AS (
    SELECT *, median(abs(rate - median_rate)) OVER (PARTITION BY code_departement, indicateur)
                  AS spread
    FROM centred
)
SELECT *, (rate - median_rate) / (1.4826 * spread) AS score
FROM scaled WHERE spread > 0 AND abs(score) > 3.5
