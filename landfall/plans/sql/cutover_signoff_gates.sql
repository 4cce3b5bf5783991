WITH gates(target_version, gate_no, findings) AS (
    SELECT unnest(['final', 'rehearsal']), 1, count(*) FROM extract_manifest_check WHERE outcome <> 'complete'
    UNION ALL
    SELECT unnest(['final', 'rehearsal']), 5, coalesce(sum(open_error_defects + untracked_errors), 0)::BIGINT
    FROM defect_gate
    UNION ALL
    SELECT target_version, 6, count(*) FILTER (NOT balanced) FROM recon_delta_explained GROUP BY target_version
    UNION ALL
    SELECT target_version, 7, if(totals_match, 0, 1) FROM recon_totals_match
)
SELECT *, if(findings = 0, 'GO', 'NO-GO') AS gate_status,
       if(max(findings) OVER (PARTITION BY target_version) = 0, 'GO', 'NO-GO') AS decision
FROM gates
