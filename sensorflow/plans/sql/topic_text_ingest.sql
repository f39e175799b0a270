-- Records of topic testsensor as text, each record once.
SELECT DISTINCT ON (partition, "offset") partition, "offset" AS offset, decode(value) AS value
FROM topic_records WHERE topic = 'testsensor'
