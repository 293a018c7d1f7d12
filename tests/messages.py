"""Small message tables built by the tests.

All rows are made up for the tests: invented request ids, region codes, fees and times.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from topup_pulse.sources.tables import MESSAGE_SCHEMA

TOPIC = "recharge-notify"
BASE_TIME = dt.datetime(2018, 10, 12, 6, 0, 0, tzinfo=dt.timezone.utc)


def recharge(result="0000", request_id="2018101214151633300001", province="100", fee="1000",
             notify="20181012141518333", service="reChargeNotifyReq", **extra) -> str:
    record = {"serviceName": service, "bussinessRst": result, "requestId": request_id, "provinceCode": province,
              "chargefee": fee, "receiveNotifyTime": notify, **extra}
    return json.dumps({k: v for k, v in record.items() if v is not None}, ensure_ascii=False)


# The ten golden messages: successes, failures, another service, a short id, a
# midnight crossing, a negative latency, a numeric result code, a late copy of an
# earlier request and a wrongly cased service name.
GOLDEN = [
    recharge(),
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","requestId":"2018101214155990000002",'
    '"provinceCode":"200","chargefee":50.5,"receiveNotifyTime":"20181012141600400"}',
    recharge(result="9999", request_id="2018101214160000000003", fee="3000", notify="20181012141609000"),
    recharge(service="payNotifyReq", request_id="2018101214170000000004", fee="7000", notify="20181012141701000"),
    '{"serviceName":"reChargeNotifyReq","requestId":"201810121500","provinceCode":"891"}',
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","requestId":"2018101223595990000006",'
    '"provinceCode":200,"chargefee":"200","receiveNotifyTime":"20181013000001250"}',
    recharge(request_id="2018101300000100000007", fee="500", notify="20181013000000900"),
    '{"serviceName":"reChargeNotifyReq","bussinessRst":0,"requestId":"2018101300010000000008",'
    '"provinceCode":"210","chargefee":"900","receiveNotifyTime":"20181013000101000"}',
    recharge(),
    recharge(service="rechargenotifyreq", request_id="2018101214180000000010", fee="100",
             notify="20181012141801000"),
]

# Region names for the codes the golden messages use (made up for the tests).
PROVINCES = [("100", "Beiling"), ("200", "Guangmar"), ("210", "Shanport"), ("891", "Xizhou")]


def messages_df(spark: SparkSession, values, partition: int = 0, start_offset: int = 0,
                log_time: dt.datetime = BASE_TIME) -> DataFrame:
    rows = [
        (TOPIC, partition, start_offset + i, None, v, log_time + dt.timedelta(seconds=i))
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def provinces_df(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(PROVINCES, "province_code string, province string")
