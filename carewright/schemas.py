"""Explicit FHIR R4 read schemas, one per resource type.

Every resource is parsed once with ``from_json`` against the schema of its type, so Spark
reads only the fields the measures use (column pruning happens inside the JSON parser) and
never infers a schema.  Date and time elements stay strings here; ``functions.fhirtime``
turns them into closed UTC intervals.  Choice elements (``onset[x]``, ``value[x]``, ...) are
sibling nullable fields, as in FHIR JSON.
"""

from __future__ import annotations

CODING = "struct<system:string,code:string,version:string,display:string>"
CONCEPT = f"struct<coding:array<{CODING}>,text:string>"
REF = "struct<reference:string>"
PERIOD = "struct<start:string,end:string>"
QUANTITY = "struct<value:decimal(28,8),unit:string,system:string,code:string>"
RANGE = f"struct<low:{QUANTITY},high:{QUANTITY}>"
SUB_EXTENSION = f"struct<url:string,valueCoding:{CODING},valueString:string>"
EXTENSION = (
    f"struct<url:string,valueCoding:{CODING},valueString:string,"
    f"extension:array<{SUB_EXTENSION}>>"
)

# Envelope of a bundle level: enough to recurse into nested Bundles, find the owner, and keep
# every leaf as its own JSON text.
NODE = (
    "struct<resourceType:string,id:string,"
    f"subject:{REF},patient:{REF},beneficiary:{REF},"
    "entry:array<struct<resource:string>>>"
)
CORRUPT = "_corrupt_record"
DOCUMENT = (
    "struct<resourceType:string,id:string,meta:struct<lastUpdated:string>,"
    f"subject:{REF},patient:{REF},beneficiary:{REF},"
    f"entry:array<struct<resource:string>>,{CORRUPT}:string>"
)

_ONSET = (
    f"onsetDateTime:string,onsetPeriod:{PERIOD},onsetAge:{QUANTITY},"
    f"onsetRange:{RANGE},onsetString:string"
)

RESOURCE_SCHEMAS: dict[str, str] = {
    "Patient": f"struct<id:string,gender:string,birthDate:string,extension:array<{EXTENSION}>>",
    "Encounter": (
        f"struct<id:string,status:string,type:array<{CONCEPT}>,period:{PERIOD},"
        f"hospitalization:struct<dischargeDisposition:{CONCEPT}>,"
        f"diagnosis:array<struct<condition:{REF},rank:int>>,"
        f"location:array<struct<location:{REF},period:{PERIOD}>>>"
    ),
    "Observation": (
        f"struct<id:string,status:string,code:{CONCEPT},effectiveDateTime:string,"
        f"effectivePeriod:{PERIOD},effectiveInstant:string,effectiveTiming:string,issued:string,"
        f"valueQuantity:{QUANTITY},valueCodeableConcept:string,valueString:string,"
        "valueBoolean:string,valueInteger:string,valueRange:string,valueRatio:string,"
        "valueSampledData:string,valueTime:string,valueDateTime:string,valuePeriod:string>"
    ),
    "Condition": (
        f"struct<id:string,code:{CONCEPT},clinicalStatus:{CONCEPT},{_ONSET},"
        f"abatementDateTime:string,abatementPeriod:{PERIOD},abatementAge:{QUANTITY},"
        f"abatementRange:{RANGE},abatementString:string,abatementBoolean:boolean,"
        "recordedDate:string>"
    ),
    "Procedure": (
        f"struct<id:string,status:string,code:{CONCEPT},performedDateTime:string,"
        f"performedPeriod:{PERIOD},performedString:string,performedAge:{QUANTITY},"
        f"performedRange:{RANGE}>"
    ),
    "ServiceRequest": f"struct<id:string,status:string,intent:string,code:{CONCEPT},authoredOn:string>",
    "MedicationRequest": (
        f"struct<id:string,status:string,intent:string,medicationCodeableConcept:{CONCEPT},"
        f"medicationReference:{REF},category:array<{CONCEPT}>,doNotPerform:boolean,"
        f"reasonCode:array<{CONCEPT}>,authoredOn:string>"
    ),
    "MedicationDispense": (
        f"struct<id:string,status:string,medicationCodeableConcept:{CONCEPT},"
        "whenHandedOver:string>"
    ),
    "Medication": f"struct<id:string,code:{CONCEPT}>",
    "AllergyIntolerance": (
        f"struct<id:string,code:{CONCEPT},clinicalStatus:{CONCEPT},"
        f"verificationStatus:{CONCEPT},{_ONSET}>"
    ),
    "Coverage": f"struct<id:string,status:string,type:{CONCEPT},period:{PERIOD},beneficiary:{REF}>",
    "DeviceRequest": (
        f"struct<id:string,status:string,intent:string,codeCodeableConcept:{CONCEPT},"
        "authoredOn:string>"
    ),
    "DeviceUseStatement": (
        f"struct<id:string,status:string,device:{REF},timingDateTime:string,"
        "timingPeriod:" + PERIOD + ",timingTiming:string>"
    ),
    "Device": f"struct<id:string,type:{CONCEPT},patient:{REF}>",
    "Location": f"struct<id:string,type:array<{CONCEPT}>>",
    "Provenance": f"struct<id:string,target:array<{REF}>,recorded:string>",
}

VALUESET = (
    "struct<resourceType:string,url:string,version:string,title:string,"
    "compose:struct<include:array<struct<system:string,version:string,"
    "concept:array<struct<code:string,display:string>>>>>,"
    f"{CORRUPT}:string>"
)

# Strict JSON: no single quotes, no NaN literals; malformed text lands in the corrupt column.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
