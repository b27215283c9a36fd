-- Rule blocks of every feed file in text order: from the word alert (any case) plus
-- whitespace (Python's Unicode whitespace set) to the first ')' after it, across line ends.
SELECT rule_file, b.rule_no::INTEGER AS rule_no, b.text
FROM rule_feeds,
     unnest(regexp_extract_all(body,
         '(?is)(alert[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+.*?\))',
         1)) WITH ORDINALITY AS b(text, rule_no)
