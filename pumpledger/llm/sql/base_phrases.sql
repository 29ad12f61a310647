-- The columns of the license report that no signature but the base phrases affects.
SELECT doc_id, len(words) AS n_words, len(found) AS n_base,
    found[1].place AS first_word, found[-1].place AS last_word,
    coalesce(array_to_string(list_sort(list_distinct([hit.label FOR hit IN found])), ','), '')
        AS base_labels
FROM (
    SELECT doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words,
        list_filter(
            list_transform(list_zip(words, words[2:], words[3:], words[4:]), lambda run, position: {
                'place': position - 1,
                'label': CASE
                    WHEN concat_ws(' ', run[1], run[2], run[3]) = 'cc by nc' THEN 'cc-by-nc'
                    ELSE CASE concat_ws(' ', run[1], run[2], run[3], run[4])
                        WHEN 'under the mit license' THEN 'mit'
                        WHEN 'apache license version 2' THEN 'apache-2'
                    END
                END
            }),
            lambda hit: hit.label IS NOT NULL
        ) AS found
    FROM documents
)
