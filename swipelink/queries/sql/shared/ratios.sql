-- $1 with the ratio of its texts x and y. ends[k] is the earliest place in y at which a common subsequence of
-- length k can end, so there are as many ends as the longest one has characters.
SELECT *, if(x = y, 100e0, 200e0 * len(list_reduce(
    list_transform(regexp_extract_all(x, '.'), lambda letter: [unicode(letter)::BIGINT]),
    lambda ends, code: list_filter(
        list_transform(
            list_prepend(0, ends),
            lambda earlier, k: least(ends[k], earlier + nullif(instr(substr(y, earlier + 1), chr(code[1]::INT)), 0))
        ),
        lambda place: place IS NOT NULL
    ),
    []::BIGINT[]
)) / (length(x) + length(y))) AS ratio
FROM $1
