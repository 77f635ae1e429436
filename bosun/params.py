"""Business parameters and the feed vocabulary.

The thresholds are the defaults of the fleet compliance rules. The alias lists
give, per landed feed, every spelling a source may use for a field, in the
order of preference; the first alias of a group names the field.
"""

from __future__ import annotations

# Compliance thresholds (defaults of the rules).
LOOKBACK_DAYS = 7            # incremental look-back of a daily run
CERT_WARNING_DAYS = 30       # certificate "expiring_soon" horizon
CERT_CRITICAL_DAYS = 7       # certificate "critical" horizon
MIN_REST_HOURS = "10.0"      # minimum daily rest (MLC), exact decimal
DEFAULT_MIN_STOCK = 2        # spare-part minimum when the feed gives none
QHSE_DUE_SOON_DAYS = 30      # QHSE "due_soon" horizon
REST_WINDOW_DAYS = 30        # trailing window of the rest-violation KPIs
HOURS_WINDOW_DAYS = 7        # trailing window of the engine-hours KPI
CONTRACT_HORIZON_DAYS = 30   # contracts counted as expiring
CONTRACT_BANDS = (30, 60)    # contract bands: ending_30d, ending_60d

VESSEL_SCOPED_FEEDS = (
    "component_feed", "hours_feed", "job_feed", "cert_feed", "rest_feed",
    "voyage_feed", "stock_feed", "qhse_feed",
)
ALL_FEEDS = (
    "vessel_feed", "component_feed", "hours_feed", "job_feed", "cert_feed",
    "crew_feed", "contract_feed", "rest_feed", "voyage_feed", "stock_feed",
    "qhse_feed",
)

# Alias groups per feed, in the order they are tried. Keys match exactly
# (case-sensitive). The first alias of each group is the field's name.
ALIASES: dict[str, list[list[str]]] = {
    "vessel_feed": [
        ["vesselId", "VesselId", "id", "Id", "Number", "number"],
        ["name", "Name", "vesselName", "VesselName"],
        ["imoNumber", "IMONumber", "imo", "Number", "number"],
        ["flag", "Flag", "flagState"],
    ],
    "component_feed": [
        ["componentId", "ComponentId", "id", "Id"],
        ["name", "Name", "componentName"],
        ["code", "Code", "componentCode"],
        ["type", "Type", "componentType"],
        ["isCounter", "IsCounter", "hasCounter"],
    ],
    "hours_feed": [
        ["componentId", "ComponentId"],
        ["date", "Date", "recordedAt", "RecordedAt", "timestamp"],
        ["hours", "Hours", "value", "Value", "runningHours"],
    ],
    "job_feed": [
        ["jobId", "JobId", "id", "Id"],
        ["componentId", "ComponentId"],
        ["name", "Name", "jobName", "description"],
        ["type", "Type", "maintenanceType"],
        ["dueDate", "DueDate", "nextDueDate", "NextDueDate"],
        ["hoursAtDue", "HoursAtDue"],
        ["closedDate", "ClosedDate", "doneDate", "completedAt"],
    ],
    "cert_feed": [
        ["certificateId", "CertificateId", "id", "Id"],
        ["crewMemberId", "CrewMemberId"],
        ["type", "Type", "certificateType", "certType"],
        ["name", "Name", "certificateName"],
        ["issueDate", "IssueDate", "issuedDate", "validFrom"],
        ["expiryDate", "ExpiryDate", "expireDate", "validTo"],
    ],
    "crew_feed": [
        ["crewMemberId", "CrewMemberId", "id", "Id"],
        ["vesselId", "VesselId"],
        ["firstName", "FirstName"],
        ["lastName", "LastName"],
        ["rank", "Rank", "rankName"],
        ["nationality", "Nationality"],
        ["contractStart"],
        ["contractEnd"],
    ],
    "contract_feed": [
        ["startDate", "StartDate"],
        ["endDate", "EndDate"],
    ],
    "rest_feed": [
        ["crewMemberId", "CrewMemberId"],
        ["date", "Date", "period", "Period"],
        ["restHours", "RestHours", "hoursRest", "actualRestHours"],
    ],
    "voyage_feed": [
        ["voyageId", "VoyageId", "id", "Id"],
        ["departurePort", "DeparturePort", "from"],
        ["arrivalPort", "ArrivalPort", "to"],
        ["departureDate", "DepartureDate", "startDate"],
        ["arrivalDate", "ArrivalDate", "endDate"],
        ["type", "Type", "voyageType"],
    ],
    "stock_feed": [
        ["partId", "PartId", "id", "Id"],
        ["name", "Name", "partName"],
        ["partNumber", "PartNumber", "number"],
        ["quantity", "Quantity", "stockQuantity", "qty"],
        ["minimumQuantity", "MinimumQuantity", "minStock"],
        ["unit", "Unit"],
    ],
    "qhse_feed": [
        ["reportId", "ReportId", "id", "Id"],
        ["type", "Type", "reportType"],
        ["title", "Title", "name", "Name"],
        ["dueDate", "DueDate"],
        ["closedDate", "ClosedDate", "completedAt"],
        ["priority", "Priority"],
    ],
}

# The identifier group of each feed (drives the missing-key rule).
ID_FIELD = {
    "vessel_feed": "vesselId", "component_feed": "componentId",
    "hours_feed": "componentId", "job_feed": "jobId",
    "cert_feed": "certificateId", "crew_feed": "crewMemberId",
    "rest_feed": "crewMemberId", "voyage_feed": "voyageId",
    "stock_feed": "partId", "qhse_feed": "reportId",
}

# Fields read as calendar dates, UTC instants and numbers, per feed.
DATE_FIELDS = {
    "job_feed": ["dueDate"],
    "cert_feed": ["issueDate", "expiryDate"],
    "crew_feed": ["contractStart", "contractEnd"],
    "contract_feed": ["startDate", "endDate"],
    "rest_feed": ["date"],
    "qhse_feed": ["dueDate"],
}
TIMESTAMP_FIELDS = {
    "hours_feed": ["date"],
    "job_feed": ["closedDate"],
    "voyage_feed": ["departureDate", "arrivalDate"],
    "qhse_feed": ["closedDate"],
}
NUMBER_FIELDS = {
    "hours_feed": ["hours"],
    "job_feed": ["hoursAtDue"],
    "rest_feed": ["restHours"],
    "stock_feed": ["quantity", "minimumQuantity"],
}


def aliases(feed: str, field: str) -> list[str]:
    """The alias list of the group named `field` in `feed`."""
    for group in ALIASES[feed]:
        if group[0] == field:
            return group
    raise KeyError(f"{feed} has no field {field}")
