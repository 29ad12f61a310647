from pumpledger.cli import main

main()
