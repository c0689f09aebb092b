SELECT alias, min(code) AS code FROM (SELECT unnest(aliases) AS alias, code FROM carriers) GROUP BY alias
