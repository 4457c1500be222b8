SELECT pkg_a AS pkgName,
    row_number() OVER (PARTITION BY pkg_a ORDER BY jaccard DESC, pkg_b) AS place,
    pkg_b AS similar_pkg, both_num, jaccard
FROM ${audience_overlaps}
QUALIFY place <= 10
