WITH described AS (
    SELECT measure,
           MAP {'count': count(*), 'mean': favg(figure), 'std': stddev_samp(figure), 'min': min(figure),
                '25%': quantile_cont(figure, 0.25), '50%': quantile_cont(figure, 0.5),
                '75%': quantile_cont(figure, 0.75), 'max': max(figure)} AS figures
    FROM line_measures
    GROUP BY measure
),
cells AS (
    SELECT statistic, measure,
           coalesce(round_even(figures[statistic] * 100, 0) / 100, if(statistic = 'count', 0, NULL)) AS figure
    FROM (SELECT unnest(['count', 'mean', 'std', 'min', '25%', '50%', '75%', 'max']) AS statistic, measure
          FROM unnest(['minutes_played', 'points', 'rebounds', 'assists', 'turnovers']) AS measures(measure))
    LEFT JOIN described USING (measure)
)
PIVOT cells ON measure IN ('minutes_played', 'points', 'rebounds', 'assists', 'turnovers') USING max(figure)
