SELECT l_orderkey, l_linenumber, l_partkey, l_suppkey,
       array_to_string(slots, '-') AS error_columns,
       len([slot FOR slot IN slots IF slot <> '']) AS n_failed
FROM (
    SELECT *, [
        if(l_orderkey IN (SELECT o_orderkey FROM orders), '', 'unknown_order'),
        if(l_returnflag IN ('A', 'N', 'R'), '', 'bad_flag'),
        if(count(*) OVER (PARTITION BY l_orderkey, l_linenumber) = 1, '', 'duplicate_line'),
        if(count(*) FILTER (l_linenumber = 1) OVER one_order = 1, '', 'first_line'),
        if(count(DISTINCT l_linestatus) OVER one_order = 1, '', 'mixed_status'),
        if(count(DISTINCT l_partkey) OVER one_order = count(l_partkey) OVER one_order,
           '', 'part_twice')] AS slots
    FROM lineitem
    WINDOW one_order AS (PARTITION BY l_orderkey)
)
