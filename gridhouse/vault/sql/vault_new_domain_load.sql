-- What vault.queries.vault_new_domain_load returns.
SELECT c_custkey, sha256(c_custkey::TEXT) AS hash_key, c_name, c_mktsegment,
    sha256(ifnull(c_name, '∅') || '|' || ifnull(c_mktsegment, '∅')) AS hash_diff,
    sha256(n_name) AS nation_hash_key,
    sha256(hash_key || nation_hash_key) AS link_hash_key
FROM customer JOIN nation ON n_nationkey = c_nationkey
