-- Porter's steps as patterns. A y that acts as a consonant is written Y until the last step.
WITH counted AS (
    SELECT word, count(*) AS n_occurrences
    FROM delivered_words
    WHERE word NOT IN (SELECT word FROM lexicon WHERE is_stop)
    GROUP BY word
), plural AS (
    SELECT word, replace(regexp_replace(word, '(^|[aeiou])y', '\1Y', 'g'), 'yy', 'yY') AS marked,
           regexp_replace(marked, '(ss|i)es$|([^s])s$', '\1\2') AS w
    FROM counted
), participle AS (
    SELECT word, regexp_replace(w, '(ed|ing)$', '') AS base,
           CASE WHEN w LIKE '%eed' THEN regexp_replace(w, '([aeiouy][^aeiouy].*ee)d$', '\1')
                WHEN base = w OR NOT regexp_matches(base, '[aeiouy]') THEN w
                WHEN regexp_matches(base, '(at|bl|iz)$') THEN base || 'e'
                WHEN lower(base[-1]) = base[-2] AND regexp_matches(base, '[^aeiouylsz]$') THEN base[:-2]
                WHEN regexp_full_match(base, '[^aeiouy]+[aeiouy][^aeiouywxY]') THEN base || 'e'
                ELSE base END AS stripped,
           regexp_replace(stripped, '([aeiouy].*)[yY]$', '\1i') AS w1
    FROM plural
), double_suffix AS (
    SELECT word,
           MAP {'ational': 'ate', 'tional': 'tion', 'enci': 'ence', 'anci': 'ance', 'izer': 'ize', 'abli': 'able',
                'alli': 'al', 'entli': 'ent', 'eli': 'e', 'ousli': 'ous', 'ization': 'ize', 'ation': 'ate',
                'ator': 'ate', 'alism': 'al', 'iveness': 'ive', 'fulness': 'ful', 'ousness': 'ous', 'aliti': 'al',
                'iviti': 'ive', 'biliti': 'ble'} AS rules,
           regexp_extract(w1, '(' || array_to_string(map_keys(rules), '|') || ')$') AS suffix,
           w1[:len(w1) - len(suffix)] AS rest,
           CASE WHEN suffix <> '' AND regexp_matches(rest, '[aeiouy][^aeiouy]') THEN rest || rules[suffix] ELSE w1 END AS w2
    FROM participle
), single_suffix AS (
    SELECT word,
           regexp_replace(w2, '([aeiouy][^aeiouy].*?)(?:(ic)(?:ate|iti|al)|(al)ize|ative|ful|ness)$', '\1\2\3') AS w3,
           regexp_replace(
               w3, '(?:al|ance|ence|er|ic|able|ible|ant|ement|ment|ent|([st])ion|ou|ism|ate|iti|ous|ive|ize)$', '\1'
           ) AS bare,
           CASE WHEN regexp_matches(bare, '([aeiouy][^aeiouy].*){2}') THEN bare ELSE w3 END AS w4
    FROM double_suffix
), final_letter AS (
    SELECT word,
           CASE WHEN regexp_full_match(w4, '[^aeiouy]+[aeiouy][^aeiouywxY]e') THEN w4
                ELSE regexp_replace(w4, '([aeiouy][^aeiouy].*)e$', '\1') END AS w5,
           CASE WHEN w5 LIKE '%ll' AND regexp_matches(w5, '([aeiouy][^aeiouy].*){2}') THEN w5[:-2] ELSE w5 END AS w6
    FROM single_suffix
)
SELECT word, CASE WHEN len(word) <= 2 THEN word ELSE replace(w6, 'Y', 'y') END AS stem, n_occurrences
FROM counted
JOIN final_letter USING (word)
