"""Small made-up feed files for the pipeline tests: two files of one quarter hour, then a late file."""

from __future__ import annotations

import datetime as dt

RADIO_NAME = "SOEM1_TN_RADIO_LINK_POWER_20200312_001500.txt"
RF_NAME = "SOEM1_TN_RFInputPower_20200312_001500.txt"
LATE_NAME = "SOEM1_TN_RADIO_LINK_POWER_20200312_011500.txt"

RADIO_BODY = """NodeName,Object,Time,NeAlias,NeType,Position,MaxRxLevel,IdLogNum,FailureDescription
n1,1/2.1+3.1/1_A_B,2020-03-12 00:15:00,NE1,T1,0,-40.0,1,-
n1,1/2/1_A_B,2020-03-12 01:00:00,NE1,T1,0,-50.0,2,link-down
n2,1/4/2_C_D,2020-03-12 00:15:00,NE2,OTHER,0,-35.0,3,-
n2,1/4/2_C_D,2020-03-12 00:15:00,NE2,T1,0,-1.0,4,timeout
n3,1/2/3_E_F,2020-03-12 00:15:00,NE3,T2,0,-20.0,5,-
"""

RF_BODY = """NodeName,Object,Time,NeAlias,NeType,Position,RFInputPower,MeanRxLevel1m,FarEndTID,IdLogNum,FailureDescription
n1,1/2.1/1,2020-03-12 00:15:00,NE1,T1,0,-45.0,0,B,1,-
n1,1/3.1/1,2020-03-12 00:15:00,NE1,T1,0,-42.0,0,B,2,-
n1,1/2.1/1,2020-03-12 01:00:00,NE1,T1,0,-41.0,0,B,3,-
n2,1/4.2/1,2020-03-12 00:15:00,NE2,T1,0,-60.0,0,D,4,-
n2,1/4.2/1,2020-03-12 00:15:00,NE2,T1,0,-2.0,0, ---- ,5,-
n3,1/2/3,2020-03-12 00:15:00,NE3,T2,0,-21.0,0,F,6,-
"""

LATE_BODY = """NodeName,Object,Time,NeAlias,NeType,Position,MaxRxLevel,IdLogNum,FailureDescription
n1,1/2/1_A_B,2020-03-12 01:00:00,NE1,T1,0,-43.0,6,-
"""

T0 = dt.datetime(2020, 3, 12, 0, 20)
FIRST = [(1, RADIO_NAME, T0, RADIO_BODY), (2, RF_NAME, T0 + dt.timedelta(minutes=1), RF_BODY)]
LATE = [(3, LATE_NAME, dt.datetime(2020, 3, 12, 1, 20), LATE_BODY)]

H0, H1 = dt.datetime(2020, 3, 12, 0), dt.datetime(2020, 3, 12, 1)
HOURLY = {
    (H0, "NE1", "T1"): (-42.0, -40.0, -2.0),
    (H0, "NE2", "T1"): (-60.0, -35.0, -25.0),
    (H1, "NE1", "T1"): (-41.0, -50.0, 9.0),
}
DAILY = {
    (H0, "NE1", "T1"): (-41.0, -40.0, -1.0),
    (H0, "NE2", "T1"): (-60.0, -35.0, -25.0),
}
