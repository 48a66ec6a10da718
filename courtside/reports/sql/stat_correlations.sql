WITH pairs AS (
    SELECT x.measure, y.measure AS other, round_even(corr(x.figure, y.figure) * 1000, 0) / 1000 AS figure
    FROM line_measures x
    JOIN line_measures y USING (line_no)
    GROUP BY ALL
    HAVING min(x.figure) < max(x.figure) AND min(y.figure) < max(y.figure)
),
cells AS (
    SELECT *
    FROM unnest(['minutes_played', 'points', 'rebounds', 'assists', 'turnovers']) AS measures(measure)
    LEFT JOIN pairs USING (measure)
)
PIVOT cells ON other IN ('minutes_played', 'points', 'rebounds', 'assists', 'turnovers') USING max(figure)
