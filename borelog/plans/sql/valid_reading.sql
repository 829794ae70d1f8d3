SELECT well_id, seq, (r15p IS NOT NULL AND r15p <> 0 AND r15p <> -999.25) AS r15p_valid, (r09p IS NOT NULL AND r09p <> 0 AND r09p <> -999.25) AS r09p_valid,
       (r39p IS NOT NULL AND r39p <> 0 AND r39p <> -999.25) AS r39p_valid,
       CAST(CAST((depth IS NOT NULL AND depth <> 0 AND depth <> -999.25) AS INTEGER) + CAST((dgrc IS NOT NULL AND dgrc <> 0 AND dgrc <> -999.25) AS INTEGER) + CAST((btvpvs IS NOT NULL AND btvpvs <> 0 AND btvpvs <> -999.25) AS INTEGER) + CAST((btcs IS NOT NULL AND btcs <> 0 AND btcs <> -999.25) AS INTEGER) + CAST((btsflag IS NOT NULL AND btsflag <> 0 AND btsflag <> -999.25) AS INTEGER) + CAST((btcss IS NOT NULL AND btcss <> 0 AND btcss <> -999.25) AS INTEGER) + CAST((r15p IS NOT NULL AND r15p <> 0 AND r15p <> -999.25) AS INTEGER) + CAST((r09p IS NOT NULL AND r09p <> 0 AND r09p <> -999.25) AS INTEGER) + CAST((r39p IS NOT NULL AND r39p <> 0 AND r39p <> -999.25) AS INTEGER) + CAST((r27p IS NOT NULL AND r27p <> 0 AND r27p <> -999.25) AS INTEGER) + CAST((ewxt IS NOT NULL AND ewxt <> 0 AND ewxt <> -999.25) AS INTEGER) + CAST((alcdlc IS NOT NULL AND alcdlc <> 0 AND alcdlc <> -999.25) AS INTEGER) + CAST((tnps IS NOT NULL AND tnps <> 0 AND tnps <> -999.25) AS INTEGER) + CAST((aldclc IS NOT NULL AND aldclc <> 0 AND aldclc <> -999.25) AS INTEGER) AS INTEGER) AS n_valid
FROM well_logs
