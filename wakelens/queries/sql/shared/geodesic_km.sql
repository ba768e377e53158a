-- Vincenty's series, with the longitude on the auxiliary sphere found by bisection, which also works at antipodes.
-- Exactly opposite latitudes are moved a millimetre apart. One-element lists give names to intermediate values.
CASE WHEN abs($1) <= 90 AND abs($3) <= 90 AND isfinite($2) AND isfinite($4) THEN
[list_reduce(
    [{'omega': p.lon + least(pi() - p.lon, p.lon / 290) / 2, 'step': least(pi() - p.lon, p.lon / 290) / 4, 'km': 0e0}
     FOR i IN range(CASE WHEN p.lon > 3 THEN 52 ELSE 22 END)],
    lambda s, unused: [[[[
        {'omega': s.omega + sign(m.miss) * s.step,
         'step': s.step / 2,
         'km': 6378.137e0 * a.sin_alpha * m.miss + 6356.752314245179e0
             * (1 + m.u / 16384 * (4096 + m.u * (-768 + m.u * (320 - 175 * m.u))))
             * (a.arc - [b * g.sin * (c.mid + b / 4 * (g.cos * (2 * c.mid ^ 2 - 1)
                                      - b / 6 * c.mid * (4 * g.sin ^ 2 - 3) * (4 * c.mid ^ 2 - 3)))
                         FOR b IN [m.u / 1024 * (256 + m.u * (-128 + m.u * (74 - 47 * m.u)))]][1])}
        FOR m IN [{'u': (1 - a.sin_alpha ^ 2) * 0.006739496742276434e0,
                   'miss': p.lon - s.omega + (1 - c.c) * p.f * a.sin_alpha
                       * (a.arc + c.c * g.sin * (c.mid + c.c * g.cos * (2 * c.mid ^ 2 - 1)))}]][1]
        FOR c IN [{'c': p.f / 16 * (1 - a.sin_alpha ^ 2) * (4 + p.f * (1 + 3 * a.sin_alpha ^ 2)),
                   'mid': g.cos - 2 * sin(p.u1) * sin(p.u2) / greatest(1 - a.sin_alpha ^ 2, 1e-15)}]][1]
        FOR a IN [{'arc': atan2(g.sin, g.cos),
                   'sin_alpha': cos(p.u1) * cos(p.u2) * sin(s.omega) / greatest(g.sin, 1e-300)}]][1]
        FOR g IN [{'sin': sqrt((cos(p.u2) * sin(s.omega)) ^ 2
                               + (cos(p.u1) * sin(p.u2) - sin(p.u1) * cos(p.u2) * cos(s.omega)) ^ 2),
                   'cos': sin(p.u1) * sin(p.u2) + cos(p.u1) * cos(p.u2) * cos(s.omega)}]][1]
 ).km
 FOR p IN [{'f': 1 / 298.257223563e0,
            'u1': atan((1 - 1 / 298.257223563e0) * tan(radians($1::DOUBLE))),
            'u2': atan((1 - 1 / 298.257223563e0) * tan(radians($3::DOUBLE)))
                - CASE WHEN $1 = -$3 AND abs(abs($4 - $2) % 360 - 180) < 1 THEN sign($3 + 1e-9) * 1e-10 ELSE 0 END,
            'lon': radians(least(abs($4::DOUBLE - $2) % 360, 360 - abs($4::DOUBLE - $2) % 360))}]][1]
END
