from helpers import received
from meterflow import schemas
from meterflow.sources.messages import parse_messages, quarantined, valid_readings

# Made-up gateway payloads for the test, valid and broken.
GOOD = '{"device_id": "A-1", "name": "TOTAL", "tag": "A-1.TOTAL", "value": 12.5, "timestamp": 1709510579136}'
PAYLOADS = {
    1: GOOD,
    2: '{"timestamp":1709510579136,"value":7,"tag":"","name":" total ","device_id":"B","unit":"m3","fw":"1.2"}',
    3: None,
    4: "",
    5: '{"device_id": "A-1", "name": "TOTAL"',
    6: "ping",
    7: '{"device_id": "A-1", "name": "TOTAL", "tag": "A-1.TOTAL", "value": "12.5", "timestamp": 1709510579136}',
    8: '{"device_id": "A-1", "name": "TOTAL", "tag": "A-1.TOTAL", "value": null, "timestamp": 1709510579136}',
    9: '{"device_id": "A-1", "name": "TOTAL", "tag": "A-1.TOTAL", "value": NaN, "timestamp": 1709510579136}',
    10: '{"device_id": "A-1", "name": "TOTAL", "tag": "A-1.TOTAL", "timestamp": 1709510579136}',
    11: '{"device_id": "A-1", "name": "TOTAL", "tag": "A-1.TOTAL", "value": 1, "timestamp": "2024-03-04T10:00:00Z"}',
    12: '{"device_id": "", "name": "TOTAL", "tag": "A-1.TOTAL", "value": 1, "timestamp": 1}',
    13: '{"device_id": "A-1", "name": "TOTAL", "value": 1, "timestamp": 1}',
    14: '[1,2,3]',
    15: 'null',
    16: '{"device_id": 5, "name": "TOTAL", "tag": "A-1.TOTAL", "value": 1, "timestamp": 1}',
    17: '{"device_id": "A-1", "name": "TOTAL", "tag": "A-1.TOTAL", "value": 1, "timestamp": 1.5}',
    18: GOOD,
    19: GOOD + " junk",
    20: GOOD + GOOD,
    21: GOOD + "}",
    22: GOOD + ",0",
    23: GOOD.replace("{", '{"unit": "m3", "unit": "l", '),
}
VALID = {1, 2, 18, 23}


def test_validation(spark):
    rows = [(k, received(k), "gw-1", v) for k, v in PAYLOADS.items()]
    parsed = parse_messages(spark.createDataFrame(rows, schemas.READING_MESSAGES))
    good = {r["msg_id"]: r for r in valid_readings(parsed).collect()}
    bad = {r["msg_id"]: r for r in quarantined(parsed).collect()}
    assert set(good) == VALID
    assert set(bad) == set(PAYLOADS) - VALID and all(r["reason"] for r in bad.values())
    assert bad[3]["payload"] is None and bad[7]["payload"] == PAYLOADS[7]
    r = good[2]
    assert (r["device_id"], r["name"], r["tag"], r["value"], r["timestamp"]) == ("B", " total ", "", 7.0, 1709510579136)


def test_each_payload_is_parsed_once(spark):
    rows = spark.createDataFrame([], schemas.READING_MESSAGES)
    for messages in (quarantined(parse_messages(rows)), valid_readings(parse_messages(rows))):
        plan = messages._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("parseJson(") == 1
